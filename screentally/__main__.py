"""Entry point for ``python -m screentally`` and ``spark-submit``."""

from screentally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
