"""Entry point for ``python -m cartweave`` and for spark-submit."""

from cartweave.cli import main

if __name__ == "__main__":
    main()
