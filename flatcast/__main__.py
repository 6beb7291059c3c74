"""Entry point for ``python -m flatcast`` and for ``spark-submit``."""

from flatcast.cli import main

if __name__ == "__main__":
    main()
