"""CLI entry point. Run with `python -m ordersieve` or pass this file to spark-submit."""

from ordersieve.cli.main import main

if __name__ == "__main__":
    main()
