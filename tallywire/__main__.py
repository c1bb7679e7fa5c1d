"""Entry point for ``python -m tallywire`` and ``spark-submit``."""

from tallywire.cli import main

if __name__ == "__main__":
    main()
