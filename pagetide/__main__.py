"""CLI entry point. Run ``python -m pagetide``, or pass this file to ``spark-submit``."""

from pagetide.cli import main

if __name__ == "__main__":
    main()
