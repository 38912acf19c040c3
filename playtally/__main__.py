"""Entry point for `python -m playtally` and for spark-submit."""

from playtally.cli import main

raise SystemExit(main())
