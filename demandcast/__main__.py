"""Entry point for ``python -m demandcast`` and ``spark-submit``."""

from demandcast.cli import main

if __name__ == "__main__":
    main()
