"""CLI entry point for ``python -m labelflow``."""

from labelflow.cli import main

if __name__ == "__main__":
    main()
