"""Entry point for ``python -m tillstream`` and for ``spark-submit``."""

from tillstream.cli.main import main

if __name__ == "__main__":
    main()
