"""CLI entry point for ``python -m adtally.llm`` and ``spark-submit``."""

from adtally.llm.cli import main

if __name__ == "__main__":
    main()
