from codeloom.cli import main

main()
