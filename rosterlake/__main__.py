"""Entry point for ``python -m rosterlake`` and ``spark-submit``."""

from rosterlake.cli import main

if __name__ == "__main__":
    main()
