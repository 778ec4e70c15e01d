"""Entry point for ``python -m apronlog`` and ``spark-submit``."""

from apronlog.cli import main

main()
