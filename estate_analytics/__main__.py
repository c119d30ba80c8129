"""Entry point for ``python -m estate_analytics`` and for ``spark-submit``."""

from estate_analytics.cli import main

if __name__ == "__main__":
    main()
