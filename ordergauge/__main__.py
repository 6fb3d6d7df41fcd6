"""Entry point for ``python -m ordergauge`` and spark-submit."""

from ordergauge.cli import main

if __name__ == "__main__":
    main()
