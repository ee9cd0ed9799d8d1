"""Entry point for ``python -m barotick`` and spark-submit."""

from barotick.cli import main

if __name__ == "__main__":
    main()
