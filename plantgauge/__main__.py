"""Entry point for ``python -m plantgauge`` and ``spark-submit``."""

from plantgauge.cli import main

if __name__ == "__main__":
    main()
