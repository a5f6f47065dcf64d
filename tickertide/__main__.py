"""Entry point for ``python -m tickertide`` and for ``spark-submit``."""

from tickertide.cli import main

if __name__ == "__main__":
    main()
