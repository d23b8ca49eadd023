"""Entry point for ``python -m hydroprofile`` and for ``spark-submit``."""

from hydroprofile.cli import main

main()
