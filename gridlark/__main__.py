"""Entry point for ``python -m gridlark`` and ``spark-submit``."""

from gridlark.cli import main

if __name__ == "__main__":
    main()
