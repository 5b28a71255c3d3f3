"""CLI entry point. See ``python -m coplay.llm --help``."""

from coplay.llm.cli import main

if __name__ == "__main__":
    main()
