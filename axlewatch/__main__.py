import sys

from axlewatch.cli import main

sys.exit(main())
