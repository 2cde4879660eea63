from tastegrid.cli import main

main()
