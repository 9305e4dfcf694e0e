"""Entry point for ``spark-submit`` and ``python -m shoptrail``."""

from shoptrail.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
