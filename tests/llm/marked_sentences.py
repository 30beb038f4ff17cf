"""Hand-written sentences with PII spans annotated between « and ». All values are synthetic."""

ANNOTATED_SENTENCES = (
    "Please ask Mrs. «Henrietta Oakes-Pym» whether the hall is free on Friday.",
    "The referral came from Dr. «Tobias McAllister», who has since retired.",
    "Gestern hat Herr «Lukas von Hohenfeld» den Vertrag unterschrieben.",
    "Nous remercions Madame «Odile de la Fresne» pour son don.",
    "According to Prof. «Ines D'Arcangelo» the samples were mislabelled.",
    "Hello, my name is «Priya Raman» and I am calling about an invoice.",
    "Ms. «Okonkwo» left her umbrella at reception.",
    "La Señora «Marta del Olmo» firmó la carta.",
    "Thanks again to Mr. «Samuel T. Wren» for the loan of the van.",
    "Signed by Dr. «Anna Maria Lindqvist» on behalf of the board.",
    "Our new neighbour «Felix Armitage» plays the tuba.",
    "The staging database uses password=«s3cr3t!Pa55» until the migration is over.",
    "Log in as admin with password: «purple-otter-sings-loudly» and change it at once.",
    'config has secret = "«b7e1c09d44aa2f6e8d31»" in plain text',
    "I found pwd=«Wint3r#2031» on a sticky note.",
    "Set the header to Bearer «h8Kq2LmZ0xVb7NcR4tYw9PaS1dFg6JeU3oIi5QzX» before retrying.",
    "the old passwd: «blue_heron_77» no longer works",
    "Our token=«a91f03c7be5d42e8» expired overnight.",
    "Deliveries go to «48 Larkspur Lane» after five o'clock.",
    "She grew up at «1207 North Alder Avenue», two doors from the library.",
    "Le bureau se trouve au «17 rue Valmont» depuis mars.",
    "You can reach the night desk on «(312) 555-0147» at any hour.",
    "His mobile, «617-555-0199», goes straight to voicemail.",
    "Rappelez-moi au «06 39 98 12 34» ce soir.",
    "Write to «tamsin [at] postbox [dot] net» if the link is broken.",
    "Questions go to «r.hale (at) example (dot) org», not to me.",
    "The form listed «219-09-9999» as the applicant's number.",
    "He travelled on passport «K48201937» that summer.",
    "Refund the deposit to «DE02 1203 0000 0000 2020 51» by Monday.",
    "The printer answers at «2001:db8::4f2a:91c» on the office network.",
    "A strong password is long, and the key is never to reuse it.",
    "The committee met on 2031-04-17 and approved a budget of $12,400.",
    "See Chapter 12 of the Field Manual, pp. 204-219, for the wiring.",
    "Version 3.14.2 fixes the crash that 27 users reported.",
    "The train leaves at 10:45 from the far end of the platform.",
    "Der Hund von nebenan bellt, und la casa de enfrente está vacía.",
)
