"""CLI entry point for ``python -m cowatch`` and ``spark-submit cowatch/__main__.py``."""

from cowatch.cli import main

if __name__ == "__main__":
    main()
