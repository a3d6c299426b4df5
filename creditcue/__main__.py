"""CLI entry point for ``python -m creditcue`` and ``spark-submit``."""

from creditcue.cli import main

raise SystemExit(main())
