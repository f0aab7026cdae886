"""Entry point for ``python -m troycast`` and ``spark-submit``."""

from troycast.cli import main

raise SystemExit(main())
