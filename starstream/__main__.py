import sys

from starstream.cli import main

sys.exit(main())
