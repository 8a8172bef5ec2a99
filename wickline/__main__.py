import sys

from wickline.cli import main

sys.exit(main())
