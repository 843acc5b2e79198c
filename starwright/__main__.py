"""CLI entry point for ``python -m starwright`` and ``spark-submit``."""

from starwright.cli import main

raise SystemExit(main())
