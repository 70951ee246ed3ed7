import sys

from lendfeed.cli import main

sys.exit(main())
