from kerbflow.cli import main

main()
