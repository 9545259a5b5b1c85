from txnrisk.cli import main

main()
