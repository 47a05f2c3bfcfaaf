import sys

from fleetodds.cli import main

if __name__ == "__main__":
    sys.exit(main())
