"""A small labelled table for training the personal-data tagger.

All addresses and numbers are made up, from ranges reserved for examples.
Personal data stands in braces after its kind.
"""

EXAMPLES = """\
write to {email:jane.doe@example.com} today
mail {email:j.smith42@example.org}, please
contact {email:info@shop.example.net}.
from {email:a_b-c@mail7.example.com} to {email:x.y@example.org}
({email:sales@example.com})
reach me at {email:kim.07@mail3.example.com} {phone:+1 (212) 555-0143} any time
call {phone:+1 (415) 555-0100} now
call {phone:(415) 555-0101} now
call {phone:415-555-0102} now
call {phone:415.555.0103} now
tel. {phone:+44 20 7946 0018}, London
tel. {phone:+49 30 23125 014} in Berlin
tel. {phone:+33 1 99 00 12 34} in Paris
tel. {phone:+34 600 000 123} in Madrid
mobile {phone:+15550100123} or {phone:+1-555-010-0124}
fax {phone:(020) 7946 0999}.
dial {phone:1-800-555-0199} free
phones {phone:(212) 555-0110} and {phone:(212) 555-0111}
server {ip:192.0.2.17} is down
server {ip:198.51.100.203}, then
from {ip:203.0.113.9} to {ip:192.0.2.254}
address {ip:10.0.0.1}:8080 answers
logged in from {ip:198.51.100.7}.
card {card:4111111111111111} was charged
card {card:4111 1111 1111 1111} was charged
card {card:5555-5555-5555-4444} was charged
amex {card:378282246310005}, valid
amex {card:3782 822463 10005} is fine
cards {card:4242424242424242} and {card:5105105105105100}
paid {card:4012888888881881} {phone:+1 (312) 555-0177} by phone
{card:6011111111111117} {email:pay.99@mail1.example.com} again
under the Apache License, Version 2.0.
General Public License, version 3.
version 10.2.1 of the tool
release 1.2.3.4567 was late
on 2024-03-01 at 10:45 we met
on 03/01/2024 at 9:15 we met
from 1998 to 2004 there were 12
in 1,234,567 cases out of 10,000,000
price $19.99 or 25% less
pages 12-15 and 101-120
chapter 7, section 3.1.4
room 101 on floor 2
order 48151623 shipped
order #1234567890 shipped
invoice 2024-00017 is open
isbn 978-0-00-000000-2 is sold
scored 3:2 in minute 90
about 3.14159 and 2.71828
the @handle and @other5 posted
meet @ 5 pm
1 2 3 4 5 6 7 8 9 10
10 20 30 40 50
covid19 and mp3 and 4x4 and h2o
sum 1000000 plus 2500000
12345 67890 are postcodes
lat 40.7128 lon -74.0060
in 2001, 2002, 2003 and 2004
size 1024x768 at 60Hz
the 1st, 2nd and 3rd
ask {email:robin@example.org} or {email:sam.lee@example.net}
her address is {email:lee_99@mail.example.com}
<{email:news@lists.example.org}> wrote
e-mail: {email:o.neil+list@example.com}, reply soon
{email:desk3@example.net} {phone:+1 (646) 555-0188} and {email:desk4@example.net}
call {phone:(646) 555-0120} or {phone:646-555-0121}
call {phone:646.555.0122} after noon
office {phone:+1 (646) 555-0123}, home {phone:+1 (718) 555-0124}
tel. {phone:+44 20 7946 0321} or {phone:(020) 7946 0322}
tel. {phone:+49 30 23125 067}, Herr Braun
tel. {phone:+33 1 99 00 56 78} le soir
tel. {phone:+34 600 000 456}, gracias
text {phone:+15550100456} tonight
order at {phone:1-800-555-0145} today
reach {phone:+1-555-010-0178}.
hosts {ip:192.0.2.33} and {ip:198.51.100.44}
ping {ip:203.0.113.120} failed
open {ip:10.1.2.3}:443 in the browser
blocked {ip:172.16.0.9}, twice
visa {card:4000056655665556} expires soon
visa {card:4000 0566 5566 5556} expires soon
pay with {card:5200-8282-8282-8210} here
amex {card:371449635398431} or {card:3714 496353 98431}
number {card:6011000990139424}, thanks
charge {card:3566002020360505} {email:buyer@example.com} once
released under version 3.0 or later.
Python 3.12.1 and Java 17.0.2
build 4.5.6.7890 was pulled
between 2023-11-30 and 2024-02-29
due 12/31/2023 by 17:30
born in 1975, moved in 1999, back in 2010
3,500 of 12,000,000 people
it cost $5.00, then $1,250.75
grew 12% in 2019 and 7.5% in 2020
see pages 33-48
section 2.4.1 and figure 7
flat 12, floor 3, house 221b
ticket 90417735 is closed
ticket #9876543210 is closed
invoice 2023-00456 was paid
isbn 978-1-11-111111-1 is out of print
won 4:1 after 120 minutes
roughly 1.41421 or 1.73205
thanks @friend1 and @friend2
lunch @ 12 or @ 1
7 8 9 10 11 12 13
100 200 300 400 500 600
the mp4 and the b2b and the r2d2
a total of 7500000 or 125000
54321 and 98765 are postcodes
at 51.5074 and -0.1278
screens of 1920x1080 and 2560x1440 at 144Hz
the 4th, 5th and 21st
""".splitlines()
