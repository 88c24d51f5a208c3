"""Entry point for ``python -m comeback`` and ``spark-submit``."""

from comeback.cli import main

if __name__ == "__main__":
    main()
