from ledgerhound.cli import main

main()
