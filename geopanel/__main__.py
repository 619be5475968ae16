from geopanel.cli import main

main()
