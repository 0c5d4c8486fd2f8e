"""Entry point for ``python -m cartwheel`` and ``spark-submit``."""

from cartwheel.cli import main

if __name__ == "__main__":
    main()
