"""Small hand-written inputs with the awkward cases of each reader.

Every row here is made up for the tests.
"""

DAILY_LINES = [
    "Day ,Doy,Month,Site,Year,Precip,Snow,Tave,Tmax,Tmin",
    "1,1,1,S1,2000,0,0,20,30,10",
    "2,2,1,S1,2000,1,2,30,40,20",
    "3,3,1,S1,2000,.,0,25,35,15",
    "1,182,7,S1,2001,2,0,80,90,70",
    "2,183,7,S1,2001,0,0,75,90,60",
    "3,184,7,S1,2001,0.5,0,85,100,70",
]

# Eight-field observation records; some have fewer fields, one has an impossible date.
OBSERVATION_CSV = """STN00000001,20190101,TMAX,100,,,W,2400
STN00000001,20190101,TMIN,0,,,W,2400
STN00000001,20190102,TMAX,200
STN00000001,20190102,TMIN,100
STN00000001,20190102,PRCP,7
STN00000001,20190103,TMAX,300
STN00000002,20190101,TMAX,0
STN00000002,20190101,TMAX,100
STN00000002,20190101,TMIN,-200
STN00000002,20190230,TMAX,50
STN00000002,20190230,TMIN,10
STN00000003,20190101,TMAX,
STN00000003,20190101,TMIN,10
STN00000009,20190101,TMAX,300
STN00000009,20190101,TMIN,200
"""


def station_line(sid, lat, lon, elev, name):
    """A 72-character catalogue line; the closing '|' keeps the name's padding visible."""
    return f"{sid:<11} {lat:>8} {lon:>9} {elev:>6}    {name:<30}|"


STATION_LINES = [
    station_line("STN00000001", "10.0000", "20.0000", "12.5", "ALPHA"),
    station_line("STN00000002", "11.0000", "21.0000", "-999.9", "BRAVO, NORTH"),
    station_line("STN00000003", "-60.0000", "-120.0000", "1500.0", "CHARLIE"),
    station_line("STN00000004", "-61.0000", "-121.0000", "0.0", "DELTA"),
]
CUT_LINE = station_line("STN00000005", "12.0000", "22.0000", "5.0", "ECHO ECHO ECHO")[:60]
BAD_LAT_LINE = station_line("STN00000006", "1x.0000", "22.0000", "5.0", "FOXTROT")
SHORT_LINE = "STN00000007  10.00"

AREA_LINES = [
    "area_type_code\tarea_code\tarea_text\tdisplay_level\tselectable\tsort_sequence\r",
    "A\tST0000000000001\tSpringfield, Northern Part\t0\tT\t1\r",
    "B\tST0000000000002\tÅland Borough\t0\tT\t2\r",
    "C\tST0000000000003\tShort\t0\tT\r",
]
