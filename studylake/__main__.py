"""CLI entry point. Run ``python -m studylake`` or pass this file to ``spark-submit``."""

from studylake.cli import main

if __name__ == "__main__":
    main()
