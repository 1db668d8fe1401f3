"""CLI entry point for ``python -m lentigo`` and ``spark-submit``."""

from lentigo.cli import main

if __name__ == "__main__":
    main()
