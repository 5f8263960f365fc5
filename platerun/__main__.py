"""Entry point for ``python -m platerun`` and for ``spark-submit``."""

from platerun.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
