"""Entry point for ``python -m tepalkit`` and for ``spark-submit``."""

from tepalkit.cli import main

if __name__ == "__main__":
    main()
