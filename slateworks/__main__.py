"""CLI entry point for ``python -m slateworks``."""

from slateworks.cli import main

raise SystemExit(main())
