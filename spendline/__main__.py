from spendline.cli import main

main()
