import sys

from hazardloom.cli import main

sys.exit(main())
