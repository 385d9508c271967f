"""Lowercase word lists."""

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = tuple("""
    a an and are as at be but by each for from has have he her his how i if in is it its not of on or she
    that the their then there they this to was we were what when where which who why will with you
    als auch auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie und von wenn wie zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui se si sur un une
    al como con del el las lo los no para por su una y
    """.split())

# English numerals.
NUMBER_WORDS = tuple("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    """.split())

# Units of length, weight, volume, time, speed, currency and proportion, as written in math word problems.
UNITS = tuple("""
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros percent degree degrees
    """.split())

# Common English insults.
INSULTS = tuple("""
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash worthless
    """.split())
