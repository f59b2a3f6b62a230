"""Entry point for `python -m starsift` and for spark-submit."""

from starsift.cli import main

if __name__ == "__main__":
    main()
