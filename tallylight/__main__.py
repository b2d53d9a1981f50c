from tallylight.cli import main

main()
