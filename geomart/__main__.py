"""``python -m geomart``: see :mod:`geomart.cli`."""

from geomart.cli import main

main()
