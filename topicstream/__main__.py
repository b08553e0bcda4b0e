"""CLI entry point for ``python -m topicstream`` and ``spark-submit``."""

from topicstream.cli import main

if __name__ == "__main__":
    main()
