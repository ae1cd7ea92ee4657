"""CLI entry point. See ``python -m fleetpulse --help``."""

from fleetpulse.cli.main import main

if __name__ == "__main__":
    main()
