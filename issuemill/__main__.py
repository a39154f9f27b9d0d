"""Entry point for `python -m issuemill` and for spark-submit."""

from issuemill.cli import main

if __name__ == "__main__":
    main()
