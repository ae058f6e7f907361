"""Entry point for ``python -m reelworks`` and ``spark-submit``."""

from reelworks.cli import main

if __name__ == "__main__":
    main()
