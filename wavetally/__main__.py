"""Entry point for ``python -m wavetally`` and ``spark-submit``."""

from wavetally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
