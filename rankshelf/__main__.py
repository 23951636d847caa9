"""Entry point for `python -m rankshelf` and `spark-submit`."""

from rankshelf.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
