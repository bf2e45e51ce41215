"""Command-line entry point."""

from lotkeeper.cli import main

if __name__ == "__main__":
    main()
