"""Entry point for ``python -m wrackline`` and spark-submit."""

from wrackline.cli import main

if __name__ == "__main__":
    main()
