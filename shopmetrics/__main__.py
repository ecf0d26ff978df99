"""Entry point for ``python -m shopmetrics`` and for ``spark-submit``."""

from shopmetrics.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
