from aislewise.llm.cli import main

main()
