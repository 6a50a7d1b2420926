"""Entry point for ``python -m quotegauge`` and ``spark-submit``."""

from quotegauge.cli import main

if __name__ == "__main__":
    main()
