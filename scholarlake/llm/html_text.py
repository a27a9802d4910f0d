"""Main text of web pages by two passes over their blocks.

The first pass labels every block of text. Containers made for navigation,
adverts, forms or comments are boilerplate, and so are blocks that are mostly
links; long blocks with many stop words are main text. All others stay open. In
the second pass an open block takes the label of its nearest decided neighbours
inside the same main element, or the page's body. When stop words find no main
text at all, the page's language may be one without a list, and every block of
some length that is not mostly links is main text.
"""

import html
import re
from itertools import groupby

import pandas as pd
from pyspark.sql import Column

from scholarlake.llm.common import text_function

#: Characters from which a block can be main text without stop words, and from which their density alone makes it so.
SHORT, LONG = 70, 200
#: Links in a run of linked blocks that make it a menu inside a main element.
MENU = 3
#: Share of stop words that running text reaches, and share of linked characters that menus exceed.
STOP_DENSITY, LINK_DENSITY = 0.3, 0.5
#: Function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Swedish, Danish and Norwegian, Polish,
#: Czech, Russian, Ukrainian, Finnish, Hungarian, Romanian, Turkish, Greek and Indonesian, one paragraph each.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be because been before being between both but by can could did do does each
for from had has have he her here his how i if in into is it its may more most must my no not of on once only or other our
out over she should since so some such than that the their them then there these they this those through to under until up
us was we were what when where whether which while who will with within without would you your

au aux avec ce ces cette comme dans de des du elle elles en est et être il ils je la le les leur leurs lui mais même ne nous
on ont ou où par pas plus pour qu que qui sa sans se ses si son sont sous sur un une vous été

aber alle als also am an auch auf aus bei bis das dass dem den denn der des die diese dieser dieses durch ein eine einem
einen einer eines er es für hat hatte ich ihr im in ist kann man mit nach nicht noch nur oder sein sich sie sind so über um
und uns unter vom von vor war waren wenn werden wie wird wir wurde zu zum zur

al algo como con cuando de del desde donde el ella ellos en entre era es esta este esto está fue ha han hasta hay la las le
les lo los más me mi muy no nos o para pero por porque que se ser si sin sobre son su sus también un una y ya

agli ai al alla alle anche che chi ci come con cui da dal dalla degli dei del della delle di e è era gli ha hanno i il in io
la le lei lo loro lui ma nei nel nella non o per più quando questa questo se si sono sua sul sulla suo tra un una uno

a ao aos as com como da das de do dos e ela ele em entre era essa esse esta este eu foi há isso já mais mas na nas no nos não
o os ou para pela pelo por que quando se sem ser seu são sua também tem um uma à é

aan als bij dan dat de der deze die dit door een en er geen had heeft het hij hun ik in is je kan maar meer met naar niet nog
of om ook op over te tot uit van voor waren was wat werd wordt worden ze zich zij zijn zo

alla att av blev de den denna det dig du efter eller en ett från för ha hade han har hon i inte jag kan med men mot när och om
på sig sin som så till under upp ut var vi vid är över af at blev både da der deres dette efter eller er et fra han havde hun
hvor ikke jeg kunne man meget mig når og også sig skal til ved vil være været å bli ble etter hva mellom mot noen seg vært

a aby ale bez być był była było były co czy dla do gdy go i ich jak jako jego jej jest już ich które który która lub ma może
na nad nie o od oraz po pod przez przy się są ta tak tego tej ten to tych tym tylko u w we z za ze że

a aby ale ani až bez by byl byla bylo být co do i jak jako je jeho jejich jen jsem jsou k které který která když mezi na nebo
není o od po pod podle pro před při s se si své ta tak také to tím v ve však z za ze že

а без бы был была были было быть в вам вас во вот все всё вы где да для до его ее её если есть же за и из или им их к как
когда которая которые который ли между мы на не него нет но о об он она они от по под при с со так также то того том только
у уже чем что чтобы эта эти это этот я

або але бо був була були було бути в вже вона вони від він для до з за зі й його та із її коли на не ні по при про під с
та так також те то той у це цей ці чи що щоб як який яка які є і

eikä ei ennen että he hän ja jo joka jonka jos jotka kanssa kuin kun mukaan mutta myös ne niin noin nyt oli olivat olla on
ovat se sekä sen siitä sitä tai tämä tämän vain voi

a az azt azonban be csak de egy el és ez ezt fel hogy ha három is itt ki közül lehet már még meg mely melyek mert mint nem
ő pedig által után vagy van volt voltak

a acest această al ale am au ca care ce cei cele cu că că de din dintre este era fi fost în iar la lui mai nu o pe pentru prin
sau se sunt sa și un unei unui

ama ancak bir bu bunu çok da daha de değil diye en gibi göre hem her için ile ise kadar ki mi ne o olan olarak olduğu oldu
sonra şu tarafından ve veya ya

από αυτό αυτή για δεν είναι είχε ένα ένας ή η ήταν θα και κατά με μετά μια μία να ο οι όπως που προς σε στα στη στην στις στο
στον στους τα τη την της τις το τον του τους των ως

ada adalah akan atau bahwa bagi dalam dan dari dengan di dia hanya ia ini itu juga karena ke kepada lebih mereka oleh pada
para saat saya sebagai sebuah secara seperti serta sudah telah tersebut tidak untuk yang
""".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template svg math title iframe textarea select button object canvas".split())
#: Elements that hold boilerplate, and class, id or role words that say so.
AROUND = frozenset("nav footer aside form dialog menu".split())
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor(?:ed|s)?|promo|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer"
    r"|(?:site|page)-header|cookies?|consent|notice|newsletter|subscribe|share|social|related|comments?|comment-\w+"
    r"|popup|modal|login|search|complementary|contentinfo)(?=$|[\s_-])", re.I)
#: Whole names that say so inside a main element, where parts of names often speak of the content.
WHOLE_NAMES = re.compile(
    r"(?:ads?|advert|advertisement|banner|sponsored|promo|nav|navbar|navigation|menu|breadcrumbs?|sidebar|cookies?|consent"
    r"|notice|newsletter|subscribe|share|social|related|comments?|popup|modal|login|search|complementary|contentinfo)"
    r"(?:[_-](?:area|articles|bar|block|body|box|buttons|container|form|links|list|notice|posts|section|slot|thread|unit"
    r"|widget|wrapper))*", re.I)
#: Elements that names can mark inside a main element, and those whose id is an anchor and marks nothing.
CONTAINERS = frozenset("article div dl main ol section table ul".split())
ANCHORS = frozenset("article main section".split())
MAIN = frozenset("article main".split())
BLOCKS = AROUND | MAIN | frozenset("""
address blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head header hr html li
ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*))>"
    r"|<[a-zA-Z/!?][^>]*>", re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Block:
    """Text of one block, how much of it is linked by how many links, its main element (0: none), and whether it stands in boilerplate."""

    def __init__(self, main: int, around: bool):
        self.parts, self.linked, self.links, self.main, self.around = [], 0, 0, main, around

    def close(self) -> bool:
        self.text = " ".join(html.unescape("".join(self.parts)).split())
        return bool(self.text)


def named_around(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element's names mark it as boilerplate.

    Outside main elements any word of a name counts. Inside, only the whole
    name of a container does.
    """
    names = [(key.lower(), "".join(values)) for key, *values in NAMES.findall(attributes)]
    if not inside:
        return any(AROUND_NAMES.search(value) for _, value in names)
    return name in CONTAINERS and any(WHOLE_NAMES.fullmatch(word) for key, value in names
                                      if key != "id" or name not in ANCHORS for word in value.split())


def blocks(page: str) -> list[Block]:
    """Blocks with text, in page order. Unclosed elements end where a main element opens or closes."""
    found, main, mains, around, depth, link, at = [], 0, 0, "", 0, False, 0
    block = Block(0, False)
    while True:
        tag = MARKUP.search(page, at)
        text = page[at: tag.start() if tag else len(page)]
        if text:
            block.parts.append(text)
            block.linked += len(text) if link else 0
        if not tag:
            break
        at, name, end = tag.end(), (tag["tag"] or "").lower(), bool(tag["end"])
        if name in HIDDEN and not end:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name == "a":
            link = not end
            block.links += link
        elif name == "br":
            block.parts.append(" ")
        if name not in BLOCKS and not (around and name == around):
            continue
        boiler = not end and name not in VOID and name not in ("body", "html") and (
            name in AROUND or name == "header" and not main
            or named_around(name, tag["rest"] or "", bool(main) or name in MAIN))
        if around and name == around:
            depth += -1 if end else 1
            around = around if depth else ""
        elif boiler and not around:
            around, depth = name, 1
        elif name in MAIN and not (around in MAIN):
            around = ""
            mains += not end
            main = 0 if end else mains
        link = False
        if block.close():
            found.append(block)
        block = Block(main, bool(around))
    if block.close():
        found.append(block)
    return found


def in_menus(found: list[Block]) -> list[bool]:
    """For every block, whether it is mostly links; inside a main element, only in a run with enough links for a menu."""
    out = []
    for (main, linked), run in groupby(found, lambda b: (b.main, b.linked > LINK_DENSITY * len(b.text))):
        run = list(run)
        out += [linked and (not main or sum(b.links for b in run) >= MENU)] * len(run)
    return out


def first_label(block: Block, in_menu: bool) -> bool | None:
    """True for main text, False for boilerplate, None when the block alone does not tell."""
    size = len(block.text)
    if block.around or in_menu:
        return False
    words = block.text.lower().split()
    dense = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_DENSITY * len(words)
    return True if dense and size >= LONG else None


def main_text(page: str | None) -> str:
    """Main text with one line per block; empty for a page without any.

    When a page marks its main elements, text outside them is boilerplate. An
    open block with no decided neighbour is main text inside a main element
    and boilerplate elsewhere.
    """
    found = blocks(page or "")
    if any(b.main and not b.around for b in found):
        found = [b for b in found if b.main]
    labels = [first_label(b, menu) for b, menu in zip(found, in_menus(found))]
    if True not in labels:
        labels = [True if label is None and len(b.text) >= SHORT else label for b, label in zip(found, labels)]

    def nearest(order) -> list[tuple[int, bool] | None]:
        out, last = [None] * len(found), {}
        for i in order:
            if labels[i] is not None and not found[i].around:
                last[found[i].main] = i, labels[i]
            out[i] = last.get(found[i].main)
        return out

    before, after = nearest(range(len(found))), nearest(reversed(range(len(found))))
    kept = []
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is None:
            near = [n for n in (before[i], after[i]) if n]
            # Equal distances with different labels count as main text.
            label = min(near, key=lambda n: (abs(n[0] - i), not n[1]))[1] if near else bool(block.main)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract(page: Column) -> Column:
    """Main text of a page's whole HTML; null gives an empty text."""
    return text_function("string", lambda: lambda pages: pd.Series([main_text(p) for p in pages], dtype=object))(page)
