"""Entry point for ``python -m playatlas`` and for ``spark-submit``."""

from playatlas.cli import main

if __name__ == "__main__":
    main()
