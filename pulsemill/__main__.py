"""Entry point for ``python -m pulsemill`` and ``spark-submit``."""

from pulsemill.cli import main

if __name__ == "__main__":
    main()
