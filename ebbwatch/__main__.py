"""CLI entry point. Run ``python -m ebbwatch`` or pass this file to ``spark-submit``."""

from ebbwatch.cli import main

if __name__ == "__main__":
    main()
