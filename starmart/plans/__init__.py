"""The warehouse load: landed files to bronze, bronze to silver dimensions, silver to gold facts."""
