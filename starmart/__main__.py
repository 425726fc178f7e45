"""Entry point for ``python -m starmart`` and ``spark-submit``."""

from starmart.cli import main

raise SystemExit(main())
