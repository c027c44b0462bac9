from cardloom.cli import main

main()
